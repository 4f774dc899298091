"""Runnable jobs over a data folder, plus the storage and join helpers they share."""
