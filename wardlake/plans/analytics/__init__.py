"""Jobs that report on patients, tests, stays and cohorts."""
