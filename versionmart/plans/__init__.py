"""Multi-run plans: judging runs, replaying them into a store, the mart chain,
reports over a replay, and the named jobs that read a data folder."""
