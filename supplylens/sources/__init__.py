"""Sources and sinks: table loads, delimited text, workbooks, landing folders, reports."""
