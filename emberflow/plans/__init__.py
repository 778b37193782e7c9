"""Reusable physical shapes: skew-safe ordered scans, the global watermark and gap sessions."""
