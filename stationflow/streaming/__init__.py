"""The speed layer: message codecs, the hourly statistics stream, the hourly table merge and lateness audits."""
