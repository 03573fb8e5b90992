"""Output writers. All of them write in parallel, and none deletes existing output."""
