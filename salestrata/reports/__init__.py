"""Dashboard metrics computed from typed order lines and the gold sales history."""
