"""The jobs. Functions named ``*_job`` take a session and the folder holding the
input tables, run the job over the whole tables and return its result."""
