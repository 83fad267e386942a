"""Multi-step pipelines that train and evaluate models and write the results to a directory."""
