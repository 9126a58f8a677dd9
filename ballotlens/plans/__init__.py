"""Composed jobs: report contexts, publishing, history and entry points."""
