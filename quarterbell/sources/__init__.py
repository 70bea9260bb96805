"""Readers that load raw tables, JSON pages, web pages, workbooks and feeds into DataFrames."""
