"""Whole jobs built from the operators: syncs, exports, note registers and full reports."""
