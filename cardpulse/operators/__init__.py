"""Joins and building blocks shared by the datasets and reports."""
