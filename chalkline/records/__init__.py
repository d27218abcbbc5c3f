"""Cleaned datasets shared by all jobs, so that entities such as the ledger have a single definition."""

from chalkline.records.landed import Records

__all__ = ["Records"]
