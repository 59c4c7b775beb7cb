"""Composed jobs: each public function takes a session and the folder holding the
planning tables and returns a lazy DataFrame."""
