"""The streaming jobs, run to completion over a recorded feed."""
