"""Scalar column helpers (labels, dates, GUID text, serials, ages) and message codecs."""
