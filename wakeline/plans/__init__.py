"""Ready-made queries. Each is a function of a session and a folder of input tables.

A query wires operators and jobs together from the raw inputs to its result. Tables that it stores on the
way go to scratch space; to keep them, call the job that it names with a folder of your own.
"""
