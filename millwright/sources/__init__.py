"""Readers, writers and codecs for input directories, stored tables, broker records, exports and logs."""
