"""Whole jobs: builds that write the model tables, checked and resumable builds, and the
entry points that run one job from a folder of source tables."""
