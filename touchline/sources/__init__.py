"""Declared schemas, table readers, current-fetch selection and writers."""
