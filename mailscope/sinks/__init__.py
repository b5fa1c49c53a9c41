"""Writers: recipient hand-off files, per-file text output and tables."""
