"""Inputs of the warehouse: landed order lines, order CSV folders, JDBC tables."""
