"""Batch jobs: the stages that populate the mart and the pipelines that orchestrate them."""
