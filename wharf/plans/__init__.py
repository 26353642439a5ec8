"""Jobs: sales reports over the input tables, landing-zone jobs, the loader, the clean load,
and the expected-result SQL the tests compare the sales jobs with."""
