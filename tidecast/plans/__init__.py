"""Named jobs and end-to-end runs over a data folder."""
