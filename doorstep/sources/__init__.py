"""Input readers, result storage and exports."""
