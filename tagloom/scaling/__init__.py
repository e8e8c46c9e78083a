"""Domain-independent utilities for keeping Spark jobs balanced and restartable."""
