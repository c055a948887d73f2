"""Ride cleaning: validation rules, the raw-to-processed transformation, and audits of removed rows."""
