"""DataFrame-to-DataFrame transforms: decoding, sessions, roll-ups, reports and checks."""
