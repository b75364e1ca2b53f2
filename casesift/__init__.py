"""casesift: Spark jobs to train, run and monitor a court case classifier."""

__version__ = "0.1.0"
