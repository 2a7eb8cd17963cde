"""Reports defined as DataFrame transformations. The jobs handle reading inputs and writing outputs."""
