"""Whole jobs and ready-made queries of (spark, folder) built from the operators."""
