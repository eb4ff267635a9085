"""Readers at the edge of the library: tables, workbook cell rows, snapshots, JDBC."""
