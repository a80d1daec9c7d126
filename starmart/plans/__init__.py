"""Build strategies for the mart: full, validated, partial, per-branch, task-based and resumable."""
