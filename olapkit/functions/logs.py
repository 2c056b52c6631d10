"""Patterns of the log formats parsed by the jobs."""

# The combined log format, one capture group per field used.
ACCESS_LINE = (r'^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} '
               r'[+-][0-9]{4})\] "([^ "]+) ([^ ]+) ([^ "]+)" ([0-9]+) ([^ ]+) '
               r'"((?:[^"\\]++|\\.)*+)" "((?:[^"\\]++|\\.)*+)"\z')
ACCESS_TIME = "dd/MMM/yyyy:HH:mm:ss Z"


# Field separator for the one-pass extraction; a matched line's fields are
# joined with it.  Lines holding it have their fields extracted one by one.
FIELD_SEP = "\u0001"
