"""Exceptions raised when a job's output fails reconciliation."""


class ReconciliationError(RuntimeError):
    """A reconciliation check found a mismatch. The job's output has not been published."""
