"""Change tracking across feed releases."""
