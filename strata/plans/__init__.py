"""Dataset builders: pure DataFrame transforms plus jobs that read, build and publish."""
