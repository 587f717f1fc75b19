"""Resumable multi-job pipelines that commit each job before starting the next."""
