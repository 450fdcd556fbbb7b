"""End-to-end jobs: the named queries and the builds that write layers."""
