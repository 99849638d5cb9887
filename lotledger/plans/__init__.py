"""The analyses, reports and end-to-end runs, each a lazy DataFrame plan."""
