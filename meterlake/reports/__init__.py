"""Business reports. Each takes processed rides from the catalog table, the stored layer or a lazy DataFrame."""
