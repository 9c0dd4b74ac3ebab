"""Storage on a shared file system: scratch tables and atomically committed output tables."""
