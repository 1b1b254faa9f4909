"""The audit trail of schema changes."""
