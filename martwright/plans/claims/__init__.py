"""Claims and the case store: finding, recovering and repairing registration numbers."""
