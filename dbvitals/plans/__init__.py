"""Analysis of captured EXPLAIN ANALYZE plans stored as one row per plan line."""
