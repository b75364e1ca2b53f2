"""DataFrame transformations and the training loop shared across jobs."""
