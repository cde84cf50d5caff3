"""Change data capture (CDC) batch jobs that apply inserts and updates and track record history."""
