"""Batch jobs, organized into one package per domain.

Each module defines DataFrame transformations, followed by the job function that applies them to a
directory of input tables. The ``.sql`` file named after a job is an independent reference
implementation in DuckDB SQL; the tests compare the two results.
"""
