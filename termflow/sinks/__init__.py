"""Result delivery: files, copies, per-partition output and side effects."""
