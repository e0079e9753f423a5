"""Conformed dimensions, each with an unassigned member for rows that have no matching key."""
