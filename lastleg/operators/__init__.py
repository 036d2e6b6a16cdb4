"""DataFrame operators shared by reports and jobs. All are skew-resistant: a hot key never overloads one task."""
