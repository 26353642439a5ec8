"""Column expressions: cell cleaning (ids, numbers, dates), naming rules, type inference helpers."""
