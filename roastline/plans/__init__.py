"""Jobs that wire the operators into the reports, one function per report."""
