"""Runnable jobs of (session, folder) that apply the operators to a folder of vote tables,
with reference SQL beside the jobs whose result it states exactly."""
