"""End-to-end jobs.  Each public function takes ``(spark, root)`` — a session
and the folder holding the input tables — plus keyword settings, and returns
a lazy DataFrame; nothing is collected to the driver."""
