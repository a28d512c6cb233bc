"""Sources: the stored tables and uploaded .xlsx workbooks."""
