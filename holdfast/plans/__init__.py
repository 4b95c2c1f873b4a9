"""Resumable multi-stage pipelines that orchestrate the other packages."""
