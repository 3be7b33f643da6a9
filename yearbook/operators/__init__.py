"""Generic DataFrame operators with no country- or indicator-specific logic.

Column names starting with an underscore are reserved for internal use; inputs should not use them.
"""
