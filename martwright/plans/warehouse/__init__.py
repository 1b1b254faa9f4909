"""Sales warehouse maintenance: loads, updates, integrity checks and exports."""
