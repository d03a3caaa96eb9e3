"""Raw table scans, typed staging loads and managed layer writes."""
