"""Jobs that write to the lake and the warehouse."""
