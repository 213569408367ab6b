"""Sales models, their diagnostics and their evaluation."""
