"""Chalkline: Spark jobs that turn raw school office records into validated tables and reports."""

__version__ = "0.1.0"
