"""Models trained on the ping history."""
