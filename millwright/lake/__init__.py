"""The Bronze, Silver and Gold tables, and the jobs that load, refresh and merge into them."""
