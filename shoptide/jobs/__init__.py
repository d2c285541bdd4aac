"""Jobs that read from and write to storage, and can be rerun or restarted safely."""
