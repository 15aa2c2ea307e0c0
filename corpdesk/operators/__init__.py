"""Relational operators: child tables, division, null-aware anti join, checks, edits, hierarchy walks."""
