"""Test that task closures are self-contained, so executors need not import the package."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from casesift.llm import decontamination, licenses, repeats, tokens, toxicity
from casesift.llm import vector_codes, vector_search, whitening

spark = (
    SparkSession.builder.master("local[2]")
    .config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "2")
    .config("spark.checkpoint.dir", sys.argv[3])
    .getOrCreate()
)
toxicity.ROUNDS, toxicity.STEPS_PER_ROUND, licenses.EPOCHS = 1, 1, 1
for job in (
    toxicity.document_toxicity,
    decontamination.contaminated_documents,
    licenses.document_licenses,
    repeats.deduplicated_passages,
    tokens.document_round_trips,
    vector_codes.compressed_embeddings,
    vector_search.nearest_embeddings,
    whitening.whitened_embeddings,
):
    assert job(spark, sys.argv[2]).collect()
"""


def test_jobs_run_without_package_on_executors(tmp_path):
    repo_root = Path(__file__).parents[2]
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    filtered_path = os.pathsep.join(
        path for path in paths if Path(path).resolve() != repo_root
    )
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(repo_root),
        data_dir,
        str(tmp_path / "shared"),
    ]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": filtered_path},
        check=True,
    )
