"""A synthetic raw extract spanning the autumn DST transition, and its expected cleaned output."""

RAW_TEXT = """\
,BETA 1,ALPHA 1,ALPHA 1,GAS 1,GAMMA 1,DELTA 1
,Nuclear,Nuclear,Nuclear,Fossil Gas,NUCLEAR,Nuclear
,Actual Aggregated,Actual Aggregated,Actual Consumption,Actual Aggregated, actual consumption ,
2024-10-27 01:00:00+02:00,900.0,,12.0,300.0,5.0,
2024-10-27 02:00:00+02:00,905.0,0.0,11.0,310.0,,
2024-10-27 02:00:00+01:00,910.0,100.0,,320.0,6.0,
2024-10-27 03:00:00+01:00,bad,,,330.0,-7.0,
"""

FILTERED_TEXT = """\
TIME,ALPHA 1,BETA 1,DELTA 1,GAMMA 1
2024-10-27T01:00:00+02:00,-12.0,900.0,,-5.0
2024-10-27T02:00:00+02:00,0.0,905.0,,
2024-10-27T02:00:00+01:00,100.0,910.0,,-6.0
2024-10-27T03:00:00+01:00,,bad,,--7.0
"""
